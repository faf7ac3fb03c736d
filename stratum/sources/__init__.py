"""Readers for landing folders and files (``files``) and writers for stored tables (``tables``)."""
