"""Readers and writers: raw exports, milestone parsing, the stored master table, request feeds."""
