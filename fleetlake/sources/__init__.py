"""Readers for landed feed tables, lake folders, dimension files and message streams."""
