"""The silver and gold tables, and the entry points that rebuild them."""
