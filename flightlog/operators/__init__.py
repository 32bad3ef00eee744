"""DataFrame operators over parsed balloon observations."""
