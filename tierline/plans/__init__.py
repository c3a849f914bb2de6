"""Business computations and the jobs that publish them."""
