"""Jobs that build and maintain the stored layers: full build, daily update,
day replay and sentiment repair."""
