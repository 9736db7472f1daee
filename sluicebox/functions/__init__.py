"""Column expressions that parse raw text, JSON and epoch times into typed values."""
