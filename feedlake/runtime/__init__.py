"""What jobs need from their surroundings: a session, shared storage, threads and retries."""
