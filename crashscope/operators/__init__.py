"""DataFrame-to-DataFrame operators for the explore and route-check jobs."""
