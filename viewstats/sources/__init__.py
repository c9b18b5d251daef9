"""Readers: typed log tables, landed text lines and the channel list."""
