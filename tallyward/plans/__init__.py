"""End-to-end batch jobs: each reads its sources, applies the rules and writes its outputs."""
