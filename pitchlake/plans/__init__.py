"""Jobs: operators composed over the stored tables, one function per job."""
