"""Rating prediction models, and tools to tune, evaluate and explain them."""
