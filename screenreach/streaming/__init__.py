"""Structured Streaming jobs that incrementally update the programme's tables and lists.

Each job stores its results and checkpoint in an ``output`` directory. Its ``writer`` takes the
streaming input and returns a ``DataStreamWriter``; the caller sets a trigger and starts the query.
A job restarted on the same directory resumes from its checkpoint, and writes are idempotent when
Spark replays a batch after a failure. There are no watermarks: records can arrive years late and
none may be dropped. A restart with different static tables, rules or model is rejected, because
the existing results depend on the original ones.
"""

from screenreach.streaming.calls import CallCleaning, CallYears, DoNotCall
from screenreach.streaming.exams import PersonProfiles
from screenreach.streaming.invitees import InviteeRouting
from screenreach.streaming.uploads import UploadIntake

__all__ = [
    "CallCleaning",
    "CallYears",
    "DoNotCall",
    "InviteeRouting",
    "PersonProfiles",
    "UploadIntake",
]
