"""Readers for the tables and raw text feeds, and the SQL views of the flight job."""
