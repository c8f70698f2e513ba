"""Jobs: the layers built from a folder of landing tables, and named reports over them."""
