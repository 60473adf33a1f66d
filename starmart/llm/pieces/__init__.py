"""Encode and decode text with a given SentencePiece model."""
