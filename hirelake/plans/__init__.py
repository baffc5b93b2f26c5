"""End-to-end jobs: loading, backup and restore, and the hiring reports."""
