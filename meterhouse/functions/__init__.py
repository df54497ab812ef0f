"""Expressions shared by every job: money, wall-clock time, keys and conditions."""
