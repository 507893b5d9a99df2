"""Readers and writers: text lines, coordinate, adjacency and edge formats, snapshots, tables."""
