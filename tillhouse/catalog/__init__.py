"""The data catalog: entries and links built from project metadata, imports, and health reports."""
