"""Families: guardians, households and their mailing lists, and parent-teacher interviews."""
