"""Jobs: the operators composed over stored tables, one function per job."""
