"""End-to-end jobs and runners that apply operators to a folder of tables."""
