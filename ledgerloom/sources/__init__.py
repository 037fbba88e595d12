"""Readers for raw tables, landed statement files and workbooks."""
