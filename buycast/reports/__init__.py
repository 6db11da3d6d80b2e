"""Read-only analyses of the action log, features and ranked lists."""
