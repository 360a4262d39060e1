"""End-to-end jobs built from the operators: explore, route checks and publishing."""
