"""Dashboard reports on spend, traffic and return on ad spend."""
