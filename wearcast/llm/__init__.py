"""Operators for preparing text, urls, chats and vectors for training language models."""
