"""End-to-end jobs over a data folder: batch queries, bootstrap, monitor cycles."""
