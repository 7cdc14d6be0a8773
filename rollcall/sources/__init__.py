"""Readers and writers: input tables, workbooks, CSV hand-over files and BI datasets."""
