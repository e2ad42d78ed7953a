"""File and relational database readers for the policy system's tables."""
