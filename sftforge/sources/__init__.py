"""Readers and validators for the jobs' inputs."""
