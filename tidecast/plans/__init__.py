"""End-to-end jobs: each reads tables, chains operators into one lazy plan and writes its outputs."""
