"""Readers: data folders, landed platform reports, CRM exports, relational databases."""
