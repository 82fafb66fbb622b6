import hashlib
import hmac
import re

import pytest

from chorus.operators.pseudonyms import pseudonymize_log
from chorus.plans import activity, files
from chorus.schemas import LOG_SCHEMA
from chorus.sources.tables import message_log

# Made up for the test.
SECRET = "not a real secret, только тест"


def hidden(name):
    return None if name is None else "p_" + hmac.new(SECRET.encode(), name.encode(), hashlib.sha256).hexdigest()


def test_names_and_mentions(spark):
    texts = ["user_1", "ask USER_12x or user_1user_2, not user_ or user 3", "", None, "user_٣ $1 \\ user_007\n", "xuser_5"]
    rows = [(i, name, "b", "d", text) for i, (name, text) in enumerate(zip(["user_1", "", None, " user_1", "É", "b"], texts))]
    found = pseudonymize_log(spark.createDataFrame(rows, LOG_SCHEMA), SECRET).orderBy("id").collect()
    mention = lambda text: text and re.sub("(?i)user_[0-9]+", lambda m: hidden(m[0]), text)
    assert [tuple(r) for r in found] == [(i, hidden(a), hidden(b), d, mention(text)) for i, a, b, d, text in rows]
    with pytest.raises(ValueError):
        pseudonymize_log(spark.createDataFrame(rows, LOG_SCHEMA), "short")


def test_copy_gives_the_same_report(spark, odd, tmp_path):
    out = str(tmp_path / "copy")
    copy = files.pseudonymize_log(spark, odd, SECRET, out)
    assert copy.count() == message_log(spark, odd).count()
    assert copy.where("sender LIKE '%user%' OR receiver LIKE '%user%' OR message RLIKE 'user_[0-9]'").isEmpty()
    assert activity.messages_per_user(spark, out).collect() == activity.messages_per_user(spark, odd).collect()
