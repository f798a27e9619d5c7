"""Structured Streaming forms of the exports.

- ``window_export``: each tumbling window of sample history is exported once,
  change-only, when the watermark passes its end; its log row follows the file.
- ``changes``: change-only filter across micro-batches with per-tag state.
- ``interval_export``: numeric scan data in closed 10-minute windows, one
  preamble file per window.

Event times are zone-less plant times. Watermarks need an instant, so each
``timestamp_ntz`` is read as a UTC instant (a pure relabelling, independent
of the session zone) and converted back on output.
"""
