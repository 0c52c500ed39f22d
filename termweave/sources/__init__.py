"""Readers and writers: tables, manifest snapshots, text folders and text exports."""
