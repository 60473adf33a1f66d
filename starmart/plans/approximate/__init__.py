"""Approximate jobs that accept a small, documented error for single-pass, bounded-memory execution or fast sampling."""
