"""DataFrame operators over events, sessions, stats, users and places."""
