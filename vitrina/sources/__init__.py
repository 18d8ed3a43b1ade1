"""Reading raw tables and CSV exports, writing results, shared run folders."""
