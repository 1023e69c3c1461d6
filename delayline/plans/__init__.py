"""Transit business logic, implemented as DataFrame transformations."""
