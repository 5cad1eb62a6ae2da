"""Text corpus preparation for LLM training. The rest of lendloom does not depend on it."""
