"""Usage and net revenue reports by pack and pack combination."""
