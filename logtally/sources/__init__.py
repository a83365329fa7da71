"""Readers and writers: text logs, collected line tables, saved count files, report files."""
