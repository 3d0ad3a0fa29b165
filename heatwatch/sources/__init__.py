"""Readers for the topic, dropped files, stored tables and relational databases."""
