"""How many secrets are found, and how many ordinary names are taken for one. All strings are made up for the test."""

import base64
import random
import string

from dispensary.llm import secrets

WORDS = """apple river mountain window kitchen garden orange yellow summer winter morning evening teacher student doctor farmer
market bridge castle island forest desert ocean planet rocket engine wheel pencil paper basket bottle mirror candle blanket pillow
carpet ladder hammer needle button jacket sweater thunder rainbow harvest journey village library museum theater concert""".split()


def spans(text):
    novelty = secrets.Novelty()
    strings = secrets.long_strings(secrets.pa.array([text]))[0]
    return secrets.find_spans(text, strings, novelty)


def test_finds_keys_and_tokens_whole_and_leaves_names_alone():
    rng = random.Random(11)
    letters = string.ascii_letters + string.digits
    encoded = lambda size: base64.b64encode(rng.randbytes(size)).decode()
    found = {"token": 0, "key": 0, "name": 0, "web": 0}
    for n in range(200):
        token = "".join(rng.choice(letters) for _ in range(rng.randint(20, 40)))
        found["token"] += any(a <= 14 and b >= 14 + len(token) for a, _, b in spans(f"credential is {token} for now"))
        body = encoded(rng.randint(600, 900))
        lines = "\n".join(body[i : i + 64] for i in range(0, len(body), 64))
        text = f"some words\n-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----\nmore words"
        found["key"] += not set(lines.split("\n")) & set(secrets.redact(text, spans(text)).split("\n"))
        parts = [base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256","typ":"JWT"}', b'{"sub":"%d"}' % rng.getrandbits(60), rng.randbytes(32))]
        text = f"Authorization: Bearer {'.'.join(parts)} sent"
        found["web"] += parts[2] not in secrets.redact(text, spans(text))
        words = [rng.choice(WORDS if n % 2 else [w for w in secrets.IDENTIFIERS if w.isalpha()]) for _ in range(rng.randint(3, 5))]
        name = words[0] + "".join(map(str.title, words[1:])) if n % 3 else "_".join(words)
        found["name"] += bool(spans(f"credential is {name} for now"))
    assert found["token"] >= 180 and found["key"] >= 180 and found["web"] >= 180 and found["name"] <= 4, found
