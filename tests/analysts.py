"""Stub analysis model that returns a fixed response for tests."""

import json

from exemptlake.models.analysts import AnalysisModel, ModelResponse

_STUB_RESPONSE = json.dumps(
    {"insights": [], "outlook": "Stable.", "flags": ["checked"]}
)
STEADY = AnalysisModel(
    "steady", lambda prompts: [ModelResponse(_STUB_RESPONSE)] * len(prompts)
)
