"""Column expressions shared by every job: text typing and common measures."""
