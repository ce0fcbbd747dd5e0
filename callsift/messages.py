"""Status messages. Do not change their wording, as monitoring may match on it."""

SUCCESS_MESSAGE = "Successfully processed new transcripts from stream."
ERROR_PREFIX = "Error processing transcripts: "
