"""Readers, conformers and writers for the raw tables and files."""
