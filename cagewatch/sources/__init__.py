"""Source table definitions and the readers that turn them into clean inputs."""
