"""Operators that turn raw documents into training data for language models."""
