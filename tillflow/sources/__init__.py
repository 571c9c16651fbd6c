"""Readers and writers: input tables, versioned snapshots, the message log, raw capture and page folders."""
