"""Structured Streaming jobs: the live forms of the summary, persistence,
relay, validation and chart jobs, each checkpointed so that a restart resumes
where it stopped."""
