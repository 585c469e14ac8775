"""Readers and writers: landed feeds, spreadsheet rows and warehouse tables."""
