"""Jobs over a data folder of raw feed tables, one function per result table."""
