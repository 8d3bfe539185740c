"""The star schema: table definitions, validation rules, and load and maintenance jobs."""
