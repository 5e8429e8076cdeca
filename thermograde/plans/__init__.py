"""Report datasets and the jobs that write them."""
