"""Stream forms of the jobs: file-folder sources, checkpointed progress and idempotent sinks."""
