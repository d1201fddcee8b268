"""Relational building blocks shared by the jobs: key deduplication, ordered
validation rules, size-checked joins, exact global ranking and multiset
comparison."""
