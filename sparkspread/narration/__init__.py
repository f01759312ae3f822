"""LLM inference pipeline: prompt construction, model calls from Spark tasks, and response logging."""
