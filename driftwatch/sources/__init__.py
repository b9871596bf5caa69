"""Input tables, and the tables and metadata that jobs persist between runs."""
