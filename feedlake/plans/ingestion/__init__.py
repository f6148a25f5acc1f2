"""Jobs that ingest raw input through the topics into the hot and cold tiers."""
