"""LLM-related queries."""
