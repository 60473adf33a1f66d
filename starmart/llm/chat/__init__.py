"""Convert conversations in any layout into training text.

The canonical schema has `conv_id`, `part` and `turns`, an array of structs with `role` and `text`. Long
conversations are split into parts, so no single row or task has to hold an entire conversation.
"""
