"""Reusable operators: skew-safe session successors, top-n and global ranking,
and the task conditions that select actions."""
