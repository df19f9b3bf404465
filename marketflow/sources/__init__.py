"""Readers for landed vendor data and writers for the tables that the jobs maintain."""
